"""Column expressions for text, timestamps, JSON, Avro and product field cleaning."""
