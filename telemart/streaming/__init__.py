"""Streaming loads: members land continuously and load once complete."""
