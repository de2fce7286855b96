"""Readers that turn raw report rows, responses and listings into typed rows."""
