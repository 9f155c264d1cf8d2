"""Generic DataFrame operators that contain no business logic and stay distributed under data skew."""
