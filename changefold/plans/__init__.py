"""Compile declarative filters, rules, views and connector chains into DataFrame plans."""
