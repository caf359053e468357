"""Readers and writers: the prescribing facts, dimension sheets, the product
dictionary releases and the result sinks."""
