"""Job argument validation, run before any data is read."""


def validate_positive_ints(**arguments: object) -> None:
    """Raise TypeError if any keyword argument is not an integer, or ValueError if it is less than 1."""
    for name, value in arguments.items():
        if isinstance(value, bool) or not isinstance(value, int):
            raise TypeError(f"{name} must be an integer, not {value!r}")
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")
