"""Storage layer: the staging area, warehouses and shared scratch space."""
