"""DataFrame operators: vocabularies, vectors, joins, features, model, evaluation, sketches."""
