"""Warehouse data model: entity specifications and the retail model built from them."""
