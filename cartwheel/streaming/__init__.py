"""The order and signup feeds as Structured Streaming queries."""
