SELECT id, name FROM class_catalog
