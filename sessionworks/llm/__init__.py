"""Operators for preparing training text: cleaning, de-duplicating, mixing and packing documents.

Each module holds one operator with its own general interface. ``queries``
applies the operators to whole tables with production parameters.
"""
