"""Approximate queries using bounded-size sketches and sampling."""
