SELECT DISTINCT parid, propertyhousenum AS house_number, propertyaddress AS street
FROM assessments WHERE propertycity = 'RIVERTON' AND classdesc = 'RESIDENTIAL'
