"""Datasets and analyses composed from functions and operators."""
