"""Readers and writers for the order-management tables."""
