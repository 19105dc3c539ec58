"""Readers and writers: input tables, the landing zone and the partitioned lake."""
