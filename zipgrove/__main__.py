from zipgrove.cli import main

main()
