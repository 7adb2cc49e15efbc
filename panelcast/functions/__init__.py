"""Column builders. Everything here compiles to Catalyst expressions; nothing runs in Python."""
