"""Writers that stay correct when a batch is retried or replayed."""
