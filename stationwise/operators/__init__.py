"""DataFrame operators over the readings log and the tables derived from it."""
