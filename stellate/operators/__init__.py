"""DataFrame operators: typing, keys, dimensions, star builds, profiles, corrections."""
