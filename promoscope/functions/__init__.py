"""Column-level helpers: literal parsing, bands, rates, channel lists."""
