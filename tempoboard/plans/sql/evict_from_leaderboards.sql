SELECT * FROM boards EXCEPT SELECT * FROM ${evicted_entries}
