"""Jobs: reports run over a folder of stored tables, and jobs that write tables."""
