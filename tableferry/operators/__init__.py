"""Operators for loading, maintaining and inspecting tables."""
