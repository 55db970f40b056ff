"""Generic DataFrame transformations, independent of specific tables or storage paths."""
