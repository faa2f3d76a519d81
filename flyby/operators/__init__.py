"""Pure DataFrame transformations over feed payloads and their records."""
