"""The refined layer: monthly marts, product rankings and the reports built on them."""
