"""Jobs: operators composed into runs over the hospital and service tables, with their writes."""
