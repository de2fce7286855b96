"""Column expressions: text cleaning, parsing, scene names and raster math."""
