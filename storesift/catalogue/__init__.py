"""Typed views of the raw game and review feeds."""
