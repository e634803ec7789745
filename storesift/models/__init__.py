"""Recommenders and text models trained on the feeds."""
