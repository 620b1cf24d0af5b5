"""Column expressions for parsing raw strings, timestamps, coordinates, IP addresses and JSON documents."""
