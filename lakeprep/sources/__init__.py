"""Readers: the lake's input tables and the structure of export files."""
