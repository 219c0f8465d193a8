"""Access review logic, implemented as DataFrame transformations."""
