"""Generic DataFrame operators that are independent of any table schema."""
