"""Synthetic, referentially consistent data of any size, for development and load tests."""
