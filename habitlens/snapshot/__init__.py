"""The snapshot: the single JSON document, encrypted or plaintext, that the dashboard reads."""
