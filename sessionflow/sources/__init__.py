"""Tables, topics and the geo lookup, and the replay-safe sinks that write them."""
