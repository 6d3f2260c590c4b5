"""Transformations from DataFrames to DataFrames.

A parameter named ``lines`` accepts bronze or silver invoice lines; ``bronze`` and ``silver`` require that layer.
"""
