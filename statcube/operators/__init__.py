"""Generic DataFrame operators that are independent of cubes, catalogs and topics."""
