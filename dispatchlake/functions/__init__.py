"""Column expressions: trimming, bus keys, plant type, scenario numbers, date and number parsing."""
