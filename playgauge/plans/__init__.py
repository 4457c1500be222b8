"""Reusable query patterns that tolerate data skew from hot keys."""
