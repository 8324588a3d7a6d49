"""Jobs: plans that read a dataset folder's tables and return one result table each."""
