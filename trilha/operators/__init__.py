"""Generic table operators: keys and ids, integrity checks, row rules, text, features, clustering."""
