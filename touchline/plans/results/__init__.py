"""Stored team results and the tables derived solely from them."""
