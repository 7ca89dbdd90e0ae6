"""Generic DataFrame operators with no lending-specific logic. Keys and columns are passed as arguments."""
