"""The scoring service's request handling, implemented as batch and streaming transformations."""
