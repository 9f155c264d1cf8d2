"""Test suite for mastlens."""
