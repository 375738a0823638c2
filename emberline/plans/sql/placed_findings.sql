SELECT g.tract, g.block_group, c.* FROM clean_inspections c JOIN parcel_crosswalk g ON g.pin = c.parcel
