SELECT unnest(['hip', 'urat', 'ais', 'hip_main', 'iphas']) AS cat_name
