"""Banking business logic, implemented as DataFrame transformations."""
