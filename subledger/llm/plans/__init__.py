"""Named queries over a directory of corpus tables, with equivalent SQL where available."""
