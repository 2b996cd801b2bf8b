"""Writers for files exported from the warehouse."""
