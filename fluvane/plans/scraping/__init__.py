"""Parse fetched hospital network wait-time pages and load the readings."""
