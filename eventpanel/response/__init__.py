"""Estimate the response of returns to earnings surprises from an event panel."""
