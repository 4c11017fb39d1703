"""Raw order lifecycle: the hot table, the cold archive, and their merged history."""
