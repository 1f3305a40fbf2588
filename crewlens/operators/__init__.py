"""Generic DataFrame operators that are independent of the HR domain and robust to key skew."""
