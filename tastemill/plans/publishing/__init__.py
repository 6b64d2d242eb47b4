"""Publishing and maintaining recommendation lists in a key-value store."""
