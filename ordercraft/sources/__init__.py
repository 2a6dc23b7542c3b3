"""Table storage and decoding of delivered JSON (order pages, rate payloads)."""
