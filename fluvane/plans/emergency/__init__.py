"""Stored emergency department (ED) wait time readings: marts, service levels and migration."""
