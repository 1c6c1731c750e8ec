"""Column expressions: keys, record predicates, text, time and the wire format."""
