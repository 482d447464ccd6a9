"""Structured Streaming loads: facts, daily ratings and the wet/dry report kept current
as review files arrive."""
