"""Writers: curated tables, stamped snapshots and micro-batch landing."""
