-- uses: dimension_keys
SELECT dimension, code, dim_key::INT AS dim_key FROM dimension_keys
