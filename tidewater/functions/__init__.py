"""Column-expression helpers: event payloads, delimited lines, access logs,
text, vectors and the Avro record codec."""
