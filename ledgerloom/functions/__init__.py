"""Per-value helpers (hashing, ABI parsing, payload codec) and Column builders."""
